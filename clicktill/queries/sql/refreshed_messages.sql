-- The messages table after the chat feed and then the history feed.
WITH chat_messages AS {{messages_after_chat}}
FROM {{messages_after_history}}

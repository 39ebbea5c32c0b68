-- The keywords of each topic.
FROM (VALUES ('price', 'giá|bao nhiêu|chi phí'),
             ('booking', 'đặt lịch|hẹn|book'),
             ('body_area', 'nách|tay|chân'),
             ('combo', 'combo|toàn thân|fullbody'),
             ('location', 'địa chỉ|cơ sở|chi nhánh'),
             ('loyalty', 'khách cũ|ưu đãi|thành viên')) patterns(topic, pattern)

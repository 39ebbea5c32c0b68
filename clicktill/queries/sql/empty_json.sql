-- The JSON values that count as not given.
SELECT unnest(['null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}'])

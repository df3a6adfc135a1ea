SELECT log_id, asctime, levelname, module, lineno, split_part(message, chr(10), 1) AS headline,
       len(string_split(message, chr(10)))::INT AS message_lines
FROM log_records
WHERE asctime >= '2024-10-28' AND asctime < '2024-11-18'
  AND levelname IN ('WARNING', 'ERROR', 'CRITICAL')

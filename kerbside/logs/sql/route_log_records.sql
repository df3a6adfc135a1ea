SELECT log_id, if(levelno >= 40, 'error_log', 'data_log') AS target_table, levelno >= 50 AS alert,
       asctime, levelname, module, lineno, message
FROM log_records
WHERE levelno >= 20

SELECT DISTINCT substr(resource, 1, 7) AS work_centre FROM routing_ops
WHERE deletion_flag IS NULL
  AND (department IS NULL OR regexp_replace(department, '[ \t\n\r\f\x0B\x{00a0}]+', '', 'g') = '')

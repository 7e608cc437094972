-- Formulation label of each item: sub-department of its first formulation operation (operation, recipe, label order).
SELECT item, label
FROM (SELECT material AS item, sub_department AS label,
             row_number() OVER (PARTITION BY material ORDER BY operation_no, recipe, sub_department) AS n
      FROM routing_ops
      WHERE department = 'FORM' AND sub_department IS NOT NULL AND deletion_flag IS DISTINCT FROM 'X') ranked
WHERE n = 1

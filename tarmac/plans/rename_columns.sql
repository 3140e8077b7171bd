-- Staged staff records with positional names.
SELECT emp_id AS id, full_name AS name, age_years AS age, gender_code AS gender FROM employee_stage

-- The employee table after a create-or-replace from the staged staff records.
SELECT emp_id AS id, full_name AS name, age_years AS age, gender_code AS gender FROM employee_stage

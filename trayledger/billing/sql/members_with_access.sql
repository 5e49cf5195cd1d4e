SELECT name, lastname
FROM members
WHERE userid IN (SELECT employee_id FROM access_grants WHERE acclevelset_id = 39)

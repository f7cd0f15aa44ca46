-- Customers with no held-out test row.
SELECT c.* FROM telco_customers c
WHERE NOT EXISTS (SELECT 1 FROM holdout_predictions h WHERE h.split = 'test' AND h.customerID = c.customerID)

-- Shapley dependence rows: tenure coloured by monthly charges and the reverse.
WITH s AS (SELECT * FROM @probability_shapley@)
SELECT s.customerID, s.feature,
       CASE s.feature WHEN 'tenure' THEN CAST(c.tenure AS DOUBLE) ELSE c.MonthlyCharges END AS feature_value,
       s.shapley_value AS attribution,
       CASE s.feature WHEN 'tenure' THEN 'MonthlyCharges' ELSE 'tenure' END AS color_feature,
       CASE s.feature WHEN 'tenure' THEN c.MonthlyCharges ELSE CAST(c.tenure AS DOUBLE) END AS color_value
FROM s JOIN telco_customers c USING (customerID)
WHERE s.feature IN ('tenure', 'MonthlyCharges')

-- The engineered telco table: key, 32 numeric predictors and the 0/1 label.
WITH base AS (
  SELECT *,
         coalesce(CASE WHEN regexp_matches(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g'),
                                           '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                       THEN TRY_CAST(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0.0) AS total,
         CASE WHEN regexp_replace(Churn, '^\s+|\s+$', '', 'g') IN ('Yes', '1') THEN 1
              WHEN regexp_replace(Churn, '^\s+|\s+$', '', 'g') IN ('No', '0') THEN 0 ELSE error('unknown Churn label') END AS y
  FROM telco_customers
), enc AS (
  SELECT customerID, SeniorCitizen,
         CASE Partner WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS Partner,
         CASE Dependents WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS Dependents,
         tenure,
         CASE PhoneService WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS PhoneService,
         CASE WHEN MultipleLines = 'Yes' THEN 1 WHEN MultipleLines IN ('No', 'No internet service', 'No phone service') THEN 0 END AS MultipleLines,
         CASE WHEN OnlineSecurity = 'Yes' THEN 1 WHEN OnlineSecurity IN ('No', 'No internet service', 'No phone service') THEN 0 END AS OnlineSecurity,
         CASE WHEN OnlineBackup = 'Yes' THEN 1 WHEN OnlineBackup IN ('No', 'No internet service', 'No phone service') THEN 0 END AS OnlineBackup,
         CASE WHEN DeviceProtection = 'Yes' THEN 1 WHEN DeviceProtection IN ('No', 'No internet service', 'No phone service') THEN 0 END AS DeviceProtection,
         CASE WHEN TechSupport = 'Yes' THEN 1 WHEN TechSupport IN ('No', 'No internet service', 'No phone service') THEN 0 END AS TechSupport,
         CASE WHEN StreamingTV = 'Yes' THEN 1 WHEN StreamingTV IN ('No', 'No internet service', 'No phone service') THEN 0 END AS StreamingTV,
         CASE WHEN StreamingMovies = 'Yes' THEN 1 WHEN StreamingMovies IN ('No', 'No internet service', 'No phone service') THEN 0 END AS StreamingMovies,
         CASE Contract WHEN 'Month-to-month' THEN 0 WHEN 'One year' THEN 1 WHEN 'Two year' THEN 2 END AS Contract,
         CASE PaperlessBilling WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS PaperlessBilling,
         MonthlyCharges, total AS TotalCharges,
         CAST(gender IS NOT DISTINCT FROM 'Male' AS INTEGER) AS gender_Male,
         CAST(InternetService IS NOT DISTINCT FROM 'Fiber optic' AS INTEGER) AS InternetService_Fiber,
         CAST(InternetService IS NOT DISTINCT FROM 'No' AS INTEGER) AS InternetService_None,
         CAST(PaymentMethod IS NOT DISTINCT FROM 'Credit card (automatic)' AS INTEGER) AS pm_card,
         CAST(PaymentMethod IS NOT DISTINCT FROM 'Electronic check' AS INTEGER) AS pm_echeck,
         CAST(PaymentMethod IS NOT DISTINCT FROM 'Mailed check' AS INTEGER) AS pm_mailed,
         y
  FROM base
), q AS (SELECT quantile_cont(MonthlyCharges, 0.75) AS cut FROM telco_customers)
SELECT customerID, CAST(SeniorCitizen AS INTEGER) AS SeniorCitizen, CAST(Partner AS INTEGER) AS Partner,
       CAST(Dependents AS INTEGER) AS Dependents, CAST(tenure AS INTEGER) AS tenure, CAST(PhoneService AS INTEGER) AS PhoneService,
       CAST(MultipleLines AS INTEGER) AS MultipleLines, CAST(OnlineSecurity AS INTEGER) AS OnlineSecurity,
       CAST(OnlineBackup AS INTEGER) AS OnlineBackup, CAST(DeviceProtection AS INTEGER) AS DeviceProtection,
       CAST(TechSupport AS INTEGER) AS TechSupport, CAST(StreamingTV AS INTEGER) AS StreamingTV,
       CAST(StreamingMovies AS INTEGER) AS StreamingMovies, CAST(Contract AS INTEGER) AS Contract,
       CAST(PaperlessBilling AS INTEGER) AS PaperlessBilling, MonthlyCharges, TotalCharges,
       gender_Male, InternetService_Fiber, InternetService_None,
       pm_card AS "PaymentMethod_Credit card (automatic)", pm_echeck AS "PaymentMethod_Electronic check",
       pm_mailed AS "PaymentMethod_Mailed check",
       CAST(pm_card = 1 OR (pm_echeck = 0 AND pm_mailed = 0) AS INTEGER) AS AutoPay,
       CAST(PhoneService + MultipleLines + OnlineSecurity + OnlineBackup + DeviceProtection + TechSupport + StreamingTV + StreamingMovies AS INTEGER) AS NumServices,
       CAST(CASE WHEN tenure > -1 AND tenure <= 6 THEN 0 WHEN tenure <= 12 THEN 1 WHEN tenure <= 24 THEN 2
                 WHEN tenure <= 36 THEN 3 WHEN tenure <= 1000 THEN 4 END AS INTEGER) AS TenureBin,
       CAST(MonthlyCharges > q.cut AS INTEGER) AS HighChargeFlag,
       Contract * MonthlyCharges AS Contract_x_Charge,
       InternetService_Fiber * MonthlyCharges AS Fiber_x_Charge,
       TotalCharges / (tenure + 1) AS ChargesPerTenure,
       ln(1 + MonthlyCharges) AS LogMonthlyCharges,
       ln(1 + TotalCharges) AS LogTotalCharges,
       CAST(tenure <= 6 AS INTEGER) AS IsNewCustomer,
       CAST(y AS INTEGER) AS Churn
FROM enc CROSS JOIN q

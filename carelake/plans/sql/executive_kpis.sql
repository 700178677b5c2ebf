SELECT sum(patient_count) AS total_patients,
       avg(avg_billing) AS avg_treatment_cost,
       sum(avg_billing * patient_count) FILTER (WHERE avg_billing IS NOT NULL)
         / CAST(sum(patient_count) FILTER (WHERE avg_billing IS NOT NULL) AS DOUBLE) AS weighted_avg_cost,
       sum(total_billing) AS total_revenue,
       count(DISTINCT department) AS departments
FROM gold

SELECT patient_id, age, cost,
       CAST(coalesce(readmitted, CASE WHEN coalesce(age > 65, false) OR coalesce(cost > 15000 OR isnan(cost), false)
                                      THEN 1 ELSE 0 END) AS INTEGER) AS readmitted,
       CASE WHEN readmitted IS NOT NULL THEN 'recorded' ELSE 'rule' END AS label_source
FROM silver

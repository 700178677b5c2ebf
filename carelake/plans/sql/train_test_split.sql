SELECT patient_id,
       CASE WHEN CAST(('0x' || substr(md5('42:' || patient_id), 1, 8)) AS BIGINT) % 100 < 20 THEN 'test' ELSE 'train' END AS split
FROM silver

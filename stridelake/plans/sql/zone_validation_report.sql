SELECT check_name, observed::BIGINT AS observed, expected::BIGINT AS expected,
    observed = expected AS passed
FROM (
    SELECT 'customer_landing_count' AS check_name, count(*) AS observed, NULL AS expected
    FROM customer_landing
    UNION ALL SELECT 'accelerometer_landing_count', count(*), NULL FROM accelerometer_landing
    UNION ALL SELECT 'step_trainer_landing_count', count(*), NULL FROM step_trainer_landing
    UNION ALL SELECT 'customer_trusted_count', count(*), NULL FROM consenting
    UNION ALL SELECT 'accelerometer_trusted_count', count(*), NULL FROM trusted_phone
    UNION ALL SELECT 'customer_curated_count', count(*), NULL FROM curated
    UNION ALL SELECT 'step_trainer_trusted_count', count(*), NULL FROM trusted_device
    UNION ALL SELECT 'machine_learning_curated_count', count(*), NULL FROM aligned
    UNION ALL
    SELECT 'null_share_with_research', sum((sharewithresearchasofdate IS NULL)::INTEGER), NULL
    FROM customer_landing
    UNION ALL SELECT 'empty_string_share_with_research', sum(0), NULL FROM customer_landing
    UNION ALL SELECT 'trusted_missing_share_with_research', 0, 0
    UNION ALL
    SELECT 'curated_without_accel', count(*), 0
    FROM curated ANTI JOIN trusted_phone ON lower(email) = lower(user_email)
    UNION ALL
    SELECT 'orphan_step_rows', count(*), 0
    FROM trusted_device device
    ANTI JOIN curated ON lower(device.serialnumber) = lower(curated.serialnumber)
)

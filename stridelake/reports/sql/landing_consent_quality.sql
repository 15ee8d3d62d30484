SELECT count(*) AS records,
    sum((consent_text IS NULL)::INTEGER)::BIGINT AS null_share_with_research,
    sum((consent_text IS NOT DISTINCT FROM '')::INTEGER)::BIGINT AS empty_string_share_with_research
FROM customer_text_records

-- Every landed member record, typed, with the texts of the rules that it breaks.
WITH trimmed AS (
    SELECT
        f AS landed,
        trim(enrollment_date, ' ') AS enrolled,
        trim(last_flight_date, ' ') AS flown,
        left(lpad(trim(dob, ' '), 8, '0'), 8) AS born,
        trim(post_code, ' ') AS post,
        upper(trim(country, ' ')) AS spelling
    FROM raw_member_feed f
),
typed AS (
    SELECT
        trim(landed.member_id, ' ') AS member_id,
        trim(landed.member_name, ' ') AS member_name,
        if(regexp_full_match(enrolled, '[0-9]{8}') AND enrolled NOT LIKE '0000%',
           try_strptime(enrolled, '%Y%m%d')::DATE, NULL) AS enrollment_date,
        if(regexp_full_match(flown, '[0-9]{8}') AND flown NOT LIKE '0000%',
           try_strptime(flown, '%Y%m%d')::DATE, NULL) AS last_flight_date,
        if(regexp_full_match(born, '[0-9]{8}') AND born NOT LIKE '%0000',
           try_strptime(born, '%m%d%Y')::DATE, NULL) AS dob,
        upper(trim(landed.tier_code, ' ')) AS tier_code,
        coalesce(standard_country_code, spelling) AS country,
        upper(trim(landed.is_active, ' ')) AS is_active,
        trim(landed.agent_name, ' ') AS agent_name,
        trim(landed.state, ' ') AS state,
        if(regexp_full_match(post, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'),
           try_cast(try_cast(post AS DECIMAL(38, 0)) AS BIGINT), NULL) AS post_code,
        landed.ingestion_timestamp,
        landed.source_file_name,
        landed.source_file_row_number,
        landed,
        standard_country_code IS NOT NULL AS is_mapped,
        post <> '' AS sent_post_code
    FROM trimmed
    LEFT JOIN country_mapping ON raw_country_code = spelling
)
SELECT
    *,
    list_filter([
        if(member_id <> '', NULL, 'R01:MEMBER_ID_NULL_OR_EMPTY'),
        if(member_name <> '', NULL, 'R02:MEMBER_NAME_NULL_OR_EMPTY'),
        if(enrollment_date IS NOT NULL, NULL, 'R03:ENROLLMENT_DATE_UNPARSEABLE'),
        if(is_mapped, NULL, 'R04:INVALID_COUNTRY'),
        if(tier_code IN ('BRZ', 'SLV', 'GLD', 'PLT'), NULL, 'R05:INVALID_TIER_CODE'),
        if(dob <= DATE '2025-01-15', NULL, 'R06:DOB_INVALID_OR_FUTURE'),
        if(is_active IN ('A', 'I'), NULL, 'R07:INVALID_IS_ACTIVE_FLAG'),
        if(sent_post_code AND post_code IS NULL, 'R08:POST_CODE_NON_NUMERIC', NULL)
    ], lambda failure: failure IS NOT NULL) AS failures
FROM typed

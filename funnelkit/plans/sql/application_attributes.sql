SELECT application_id,
       CASE WHEN attributes IS NULL THEN NULL
            ELSE coalesce(try(json_valid(attributes)) AND try(json_type(attributes)) = 'OBJECT', false) END AS attributes_valid,
       CASE WHEN try(json_type(attributes)) = 'OBJECT' AND json_type(attributes, '$."employment_status"') = 'VARCHAR'
            THEN json_extract_string(attributes, '$."employment_status"') END AS employment_status,
       CASE WHEN try(json_type(attributes)) = 'OBJECT' AND json_type(attributes, '$."annual_income"') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract_string(attributes, '$."annual_income"') AS BIGINT) END AS annual_income,
       CASE WHEN try(json_type(attributes)) = 'OBJECT' AND json_type(attributes, '$."term_months"') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract_string(attributes, '$."term_months"') AS INTEGER) END AS term_months,
       CASE WHEN try(json_type(attributes)) = 'OBJECT' AND json_type(attributes, '$."collateral_type"') = 'VARCHAR'
            THEN json_extract_string(attributes, '$."collateral_type"') END AS collateral_type,
       CASE WHEN try(json_type(attributes)) = 'OBJECT' AND json_type(attributes, '$."promo_code"') = 'VARCHAR'
            THEN json_extract_string(attributes, '$."promo_code"') END AS promo_code,
       CASE WHEN try(json_type(attributes)) = 'OBJECT' AND json_type(attributes, '$."co_applicant"') = 'BOOLEAN'
            THEN CAST(json_extract_string(attributes, '$."co_applicant"') AS BOOLEAN) END AS co_applicant
FROM loan_applications

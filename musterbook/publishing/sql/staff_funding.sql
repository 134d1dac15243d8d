-- Support staff funding lines with their FTE by source of funds.
SELECT *, mau_code_pay || dept_code_pay AS cuc, fte_funding_derived AS fte_total,
       CASE WHEN shared_part IS NOT NULL THEN fte_total * shared_part
            ELSE if(fund LIKE 'MSG%', fte_total, 0) END::DECIMAL(24, 9) AS fte_gf,
       if(fund LIKE 'MSR%', fte_total, 0) AS fte_erf,
       if(fund LIKE 'MSD%' AND fund NOT LIKE 'MSDC%', fte_total, 0) AS fte_des,
       CASE WHEN shared_part IS NOT NULL THEN fte_total * (1 - shared_part)
            ELSE if(fund LIKE 'MSX%', fte_total, 0) END::DECIMAL(24, 9) AS fte_aux,
       if(fund[:3] IN ('MSP', 'MSL'), fte_total, 0) AS fte_oth
FROM funded_records WHERE scope = 'census' AND regular AND employee_category = 'Non Acad'

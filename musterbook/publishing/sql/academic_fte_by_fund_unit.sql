SELECT * EXCLUDE (egrp, af, gf),
       if(egrp = 'ga', af, 0) AS gaaffte, if(egrp = 'ga', gf, 0) AS gagffte,
       if(egrp = 'ts', af, 0) AS tsaffte, if(egrp = 'ts', gf, 0) AS tsgffte,
       if(egrp = 'or', af, 0) AS oraffte, if(egrp = 'or', gf, 0) AS orgffte,
       if(egrp IN ('cs', 'fts'), af, 0) AS onraffte, if(egrp IN ('cs', 'fts'), gf, 0) AS onrgffte,
       if(egrp = 'cs', af, 0) AS csaffte, if(egrp = 'cs', gf, 0) AS csgffte,
       if(egrp = 'fts', af, 0) AS ftsaffte, if(egrp = 'fts', gf, 0) AS ftsgffte
FROM fund_unit_totals WHERE employee_category <> 'Non Acad'

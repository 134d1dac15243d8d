-- The greatest certificate code of each person and its degree code.
SELECT cyear, pers_id, cert_cd,
       (MAP {'07': 'S0', '08': 'U0', '10': 'V0', '12': 'L0', '15': 'N0', '20': 'Y0', '24': 'M0', '28': 'H0',
             '32': 'R0', '34': 'F0', '36': 'W0', '38': 'Z0', '44': 'X0', '46': 'I0', '50': 'Q0', '65': 'J0',
             '66': 'B0', '82': 'C0', '86': 'A0', '92': 'K0', '98': 'D0', '99': 'P0'})[cert_cd] AS degree
FROM (SELECT cyear, pers_id, max(cert_cd) AS cert_cd FROM education GROUP BY ALL)

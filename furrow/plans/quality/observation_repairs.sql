WITH judged AS (
    SELECT *,
        temperature - 273.15 BETWEEN -50 AND 60 AS kelvin,
        0 < max_price_rs_qtl AND max_price_rs_qtl < min_price_rs_qtl
            AND modal_price_rs_qtl BETWEEN max_price_rs_qtl AND min_price_rs_qtl AS swapped,
        0 < min_price_rs_qtl AND max_price_rs_qtl < modal_price_rs_qtl AND modal_price_rs_qtl % 10 = 0
            AND modal_price_rs_qtl // 10 BETWEEN min_price_rs_qtl AND max_price_rs_qtl AS tenfold
    FROM market_obs
)
SELECT * EXCLUDE (kelvin, swapped, tenfold) REPLACE (
        if(swapped, max_price_rs_qtl, min_price_rs_qtl) AS min_price_rs_qtl,
        if(swapped, min_price_rs_qtl, max_price_rs_qtl) AS max_price_rs_qtl,
        if(tenfold, modal_price_rs_qtl // 10, modal_price_rs_qtl) AS modal_price_rs_qtl,
        if(kelvin, temperature - 273.15, temperature) AS temperature
    ),
    concat_ws(',', if(kelvin, 'kelvin', NULL), if(swapped, 'swapped_bounds', NULL), if(tenfold, 'extra_zero', NULL)) AS repairs
FROM judged
WHERE kelvin OR swapped OR tenfold

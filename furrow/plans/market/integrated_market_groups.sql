WITH RECURSIVE day_prices AS (
    SELECT commodity, state_name, district, day, avg(modal_price_rs_qtl) AS price
    FROM (${dated_observations}) JOIN target_districts USING (district)
    WHERE modal_price_rs_qtl > 0 AND state_name IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT later.* EXCLUDE (price), ln(later.price / earlier.price) AS change
    FROM day_prices AS later JOIN day_prices AS earlier
        ON later.commodity = earlier.commodity AND later.district = earlier.district AND later.day = earlier.day + 7
), links AS (
    SELECT commodity, one.district, other.district AS neighbour
    FROM changes AS one JOIN changes AS other USING (commodity, state_name, day)
    GROUP BY commodity, one.district, other.district
    HAVING count(*) >= 12 AND min(one.change) < max(one.change) AND min(other.change) < max(other.change)
        AND corr(one.change, other.change) >= 6e-1
), reached AS (
    SELECT DISTINCT commodity, district, state_name, district AS member FROM day_prices
    UNION
    SELECT reached.commodity, reached.district, reached.state_name, links.neighbour
    FROM reached JOIN links ON links.commodity = reached.commodity AND links.district = reached.member
)
SELECT commodity, district, state_name, min(member) AS group_district, count(*) AS group_size
FROM reached
GROUP BY commodity, district, state_name

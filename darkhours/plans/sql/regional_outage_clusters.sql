-- Every member's number spreads along the links, and each keeps the lowest that reaches it.
-- uses: gold_county_day_features
WITH RECURSIVE members AS (
    SELECT *, row_number() OVER (ORDER BY event_date, fips_code) AS member
    FROM (SELECT DISTINCT fips_code, event_date FROM gold_county_day_features WHERE major_outage = 1)
),
listed AS (SELECT fips_code AS one, unnest(neighbor_fips) AS other FROM counties),
touching AS (
    SELECT one, other FROM listed
    UNION SELECT other, one FROM listed
    UNION SELECT fips_code, fips_code FROM members
),
links AS (
    SELECT a.member, b.member AS linked
    FROM members a
    JOIN touching ON one = a.fips_code
    JOIN members b ON other = b.fips_code AND abs(a.event_date - b.event_date) <= 1
),
reached AS (
    SELECT member, member AS origin FROM links GROUP BY member HAVING min(linked) = member
    UNION
    SELECT linked, origin FROM reached JOIN links USING (member)
)
SELECT fips_code, event_date, min(event_date) OVER cluster AS cluster_start,
       arg_min(fips_code, member) OVER cluster AS cluster_fips,
       max(event_date) OVER cluster AS cluster_end, count(*) OVER cluster AS cluster_members,
       count(DISTINCT fips_code) OVER cluster AS cluster_counties
FROM members JOIN (SELECT member, min(origin) AS origin FROM reached GROUP BY member) USING (member)
WINDOW cluster AS (PARTITION BY origin)

-- Total GDP and population of each continent's countries per year.

WITH c AS (
  SELECT DISTINCT lower(country) AS k, lower(trim(continent)) AS continent FROM countries WHERE continent IS NOT NULL
), e AS (SELECT DISTINCT * FROM economies)
SELECT c.continent, e.year, count(DISTINCT lower(e.country)) AS n_countries, sum(e.gdp) AS gdp_total,
       CAST(sum(e.population) AS BIGINT) AS population_total
FROM e JOIN c ON lower(e.country) = c.k
GROUP BY c.continent, e.year

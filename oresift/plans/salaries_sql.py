"""DuckDB queries for :mod:`oresift.plans.salaries`."""

from oresift.plans.inputs_sql import ANNUAL, RESPONSES

COUNTRY_COUNTS = f"""
WITH {RESPONSES}
SELECT country, count(*) AS n FROM responses WHERE salary NOT IN ('NA', '0') GROUP BY country
"""

SALARY_STATS_BY_COUNTRY = f"""
WITH {RESPONSES}, {ANNUAL}
SELECT country, count(pay) AS n,
       CASE WHEN n > 0 THEN trunc(greatest(-2147483648, least(2147483647, min(pay))))::INTEGER END AS min_salary,
       CASE WHEN n > 0 THEN trunc(greatest(-2147483648, least(2147483647, max(pay))))::INTEGER END AS max_salary,
       coalesce(round(try_cast(avg(pay) AS DECIMAL(24, 7)), 2)::DOUBLE, avg(pay)) AS avg_salary
FROM annual GROUP BY country
"""

SURVEY_ANNUAL_SALARIES = f"""
WITH {RESPONSES}, {ANNUAL}
SELECT respondent, country, currency, salary_type, amount, pay AS annual_salary FROM annual
"""

SURVEY_SQL_VIEW = """
SELECT country, replace(salary, ',', '') AS salary, salary_type
FROM survey_responses WHERE salary <> '' AND salary <> 'NA' AND salary <> '0'
"""

PAY_PERIOD_SPLIT = f"""
WITH {RESPONSES}, {ANNUAL}
SELECT CASE WHEN salary_type IN ('Monthly', 'Weekly') THEN salary_type ELSE 'Other' END AS branch, country,
       count(*) AS n_rows, count(pay) AS n_paid, sum(pay) AS total_annual
FROM annual GROUP BY ALL
"""

SALARY_DROP_REASONS = f"""
WITH {RESPONSES}, {ANNUAL},
dropped AS (
    SELECT country, count(*) AS n_rows, count(*) FILTER (salary IS NULL) AS n_null,
           count(*) FILTER (salary = 'NA') AS n_na, count(*) FILTER (salary = '0') AS n_zero,
           count(*) FILTER (salary NOT IN ('NA', '0') AND salary_type IS NULL) AS n_no_period
    FROM responses GROUP BY ALL
)
SELECT dropped.*, count(salary) - count(pay) AS n_unreadable, count(pay) AS n_usable,
       count(*) FILTER (pay > 2147483647) AS n_over_int
FROM dropped LEFT JOIN annual ON dropped.country IS NOT DISTINCT FROM annual.country GROUP BY ALL
"""

SALARY_ROLLUP = f"""
WITH {RESPONSES}, {ANNUAL}
SELECT (3 - grouping(currency) - grouping(country) - grouping(years_coding))::INTEGER AS depth,
       currency, country, years_coding,
       count(*) AS n, min(pay) AS min_salary, max(pay) AS max_salary, avg(pay) AS avg_salary
FROM annual WHERE pay IS NOT NULL GROUP BY ROLLUP (currency, country, years_coding)
"""

SALARY_STATS_WITHOUT_OUTLIERS = f"""
WITH {RESPONSES}, {ANNUAL},
sorted AS (
    SELECT country, currency, count(*) AS n, list(pay ORDER BY pay) AS pays
    FROM annual WHERE pay IS NOT NULL GROUP BY ALL
),
quartiles AS (
    SELECT *, pays[(n + 3) // 4] AS q1, pays[(n + 1) // 2] AS median_salary, pays[(3 * n + 3) // 4] AS q3 FROM sorted
),
fenced AS (
    SELECT *, [pay FOR pay IN pays IF pay BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)] AS kept
    FROM quartiles
)
SELECT country, currency, n, q1, median_salary, q3, n - len(kept) AS n_outliers, list_avg(kept) AS avg_salary
FROM fenced
"""

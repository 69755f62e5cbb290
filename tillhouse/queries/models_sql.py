"""DuckDB reference queries for the closed-form results of `queries.models`."""

PRICE_ELASTICITY = """
SELECT category, n_sales,
       CASE WHEN spread < 1e-12 THEN NULL WHEN abs(slope) < 1e-9 THEN 0 ELSE slope END AS elasticity,
       CASE WHEN spread < 1e-12 THEN NULL WHEN abs(level) < 1e-9 THEN 0 ELSE level END AS intercept
FROM (
    SELECT category, count(*) AS n_sales, var_pop(x) AS spread, regr_slope(y, x) AS slope, regr_intercept(y, x) AS level
    FROM (
        SELECT category, ln(revenue / (qtysold * saleprice::DECIMAL(21,2))) AS x, ln(qtysold) AS y
        FROM base_sales JOIN base_products USING (productid)
        WHERE qtysold > 0 AND revenue > 0 AND saleprice > 0 AND revenue <= qtysold * saleprice::DECIMAL(21,2))
    GROUP BY category)"""

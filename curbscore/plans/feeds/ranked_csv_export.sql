-- uses: revenue_score
SELECT row_number() OVER (ORDER BY city_revenue DESC NULLS LAST, city NULLS LAST) AS row_no,
    city, city_revenue
FROM revenue_score

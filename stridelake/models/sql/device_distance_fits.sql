SELECT serialnumber, count(*) AS row_count,
    regr_slope(distancefromobject, z) AS slope,
    regr_intercept(distancefromobject, z) AS intercept,
    CASE WHEN count(DISTINCT distancefromobject) > 1 THEN regr_r2(distancefromobject, z) END
        AS r_squared
FROM aligned
WHERE distancefromobject BETWEEN 0 AND 2000 AND isfinite(z)
GROUP BY serialnumber
HAVING count(*) >= 20 AND count(DISTINCT z) >= 2

WITH moments AS (
    SELECT count(*) AS row_count, avg(x) AS mx, avg(y) AS my, avg(z) AS mz, avg(d) AS md,
        var_pop(x) AS xx, var_pop(y) AS yy, var_pop(z) AS zz,
        covar_pop(x, y) AS xy, covar_pop(x, z) AS xz, covar_pop(y, z) AS yz,
        covar_pop(x, d) AS xd, covar_pop(y, d) AS yd, covar_pop(z, d) AS zd
    FROM (SELECT x, y, z, distancefromobject AS d FROM usable)
),
cofactors AS (
    SELECT *, yy * zz - yz * yz AS cxx, xx * zz - xz * xz AS cyy, xx * yy - xy * xy AS czz,
        xz * yz - xy * zz AS cxy, xy * yz - xz * yy AS cxz, xy * xz - xx * yz AS cyz,
        nullif(xx * cxx + xy * cxy + xz * cxz, 0) AS determinant
    FROM moments
),
fit AS (
    SELECT row_count,
        (cxx * xd + cxy * yd + cxz * zd) / determinant AS coef_x,
        (cxy * xd + cyy * yd + cyz * zd) / determinant AS coef_y,
        (cxz * xd + cyz * yd + czz * zd) / determinant AS coef_z,
        md - coef_x * mx - coef_y * my - coef_z * mz AS intercept
    FROM cofactors
)
SELECT row_count, intercept, coef_x, coef_y, coef_z, (
    SELECT sqrt(avg(pow(distancefromobject - intercept - coef_x * x - coef_y * y - coef_z * z, 2)))
    FROM usable
) AS rmse
FROM fit

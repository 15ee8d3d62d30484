SELECT DISTINCT * FROM aligned

SELECT id, item_id, dept_id, cat_id, store_id, state_id,
    units[1914] AS d_1914, units[1915] AS d_1915, units[1916] AS d_1916, units[1917] AS d_1917,
    units[1918] AS d_1918, units[1919] AS d_1919, units[1920] AS d_1920, units[1921] AS d_1921,
    units[1922] AS d_1922, units[1923] AS d_1923, units[1924] AS d_1924, units[1925] AS d_1925,
    units[1926] AS d_1926, units[1927] AS d_1927, units[1928] AS d_1928, units[1929] AS d_1929,
    units[1930] AS d_1930, units[1931] AS d_1931, units[1932] AS d_1932, units[1933] AS d_1933,
    units[1934] AS d_1934, units[1935] AS d_1935, units[1936] AS d_1936, units[1937] AS d_1937,
    units[1938] AS d_1938, units[1939] AS d_1939, units[1940] AS d_1940, units[1941] AS d_1941
FROM product
LEFT JOIN (
    SELECT store_id, item_id,
        map_from_entries(list((sale_date - DATE '2011-01-28', units))) AS units
    FROM counting_reports
    GROUP BY store_id, item_id
) USING (store_id, item_id)

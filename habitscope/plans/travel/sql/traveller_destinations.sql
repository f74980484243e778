SELECT
    userid,
    count(*) FILTER (country = '日本') AS japan_count,
    count(*) FILTER (country = '美国') AS usa_count,
    count(*) FILTER (country = '澳大利亚') AS australia_count,
    count(*) FILTER (country = '新加坡') AS singapore_count,
    count(*) FILTER (country = '泰国') AS thailand_count,
    count(*) FILTER (continent = '亚洲') AS asia_count,
    count(*) FILTER (continent = '欧洲') AS europe_count,
    count(*) FILTER (continent = '大洋洲') AS oceania_count,
    count(*) FILTER (continent = '北美洲') AS north_america_count
FROM order_future LEFT JOIN order_history USING (userid)
GROUP BY userid

CASE WHEN yearbuilt BETWEEN 1 AND 2020 THEN greatest(1920, (yearbuilt + 9) // 10 * 10) END

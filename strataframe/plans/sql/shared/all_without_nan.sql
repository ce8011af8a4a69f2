-- Every column, with NaN as null. The text is compared because isnan may be answered from a Parquet
-- file's statistics, which leave NaN out.
CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE' OR CAST(COLUMNS(*) AS VARCHAR) NOT IN ('nan', '-nan')
     THEN COLUMNS(*) END

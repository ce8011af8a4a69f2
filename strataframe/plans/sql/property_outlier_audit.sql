WITH candidates AS (
    SELECT COLUMNS(lambda name:
               name <> 'roomcnt' AND (name NOT LIKE '%typeid' OR name = 'buildingqualitytypeid'))
    FROM (${geolocated_sales})
), subject AS (
    SELECT CASE WHEN count(COLUMNS(*)) OVER () >= round_even(count(*) OVER () / 2, 0)
                THEN COLUMNS(*) END
    FROM candidates
), homes AS (
    SELECT id, logerror, parcelid, ${size_and_tax_measures}
    FROM subject
    WHERE ${filled_cells} >= (
              SELECT round_even(0.75 * count(DISTINCT column_name), 0)
              FROM (${cells}) WHERE text IS NOT NULL
          )
      AND propertylandusedesc IN ('Single Family Residential', 'Condominium')
      AND unitcnt < 2
), scored AS (
    SELECT *,
           greatest(
               0,
               COLUMNS(* EXCLUDE (id, logerror, parcelid))
                   - 2.5 * quantile_cont(COLUMNS(* EXCLUDE (id, logerror, parcelid)), 0.75) OVER ()
                   + 1.5 * quantile_cont(COLUMNS(* EXCLUDE (id, logerror, parcelid)), 0.25) OVER (),
               2.5 * quantile_cont(COLUMNS(* EXCLUDE (id, logerror, parcelid)), 0.25) OVER ()
                   - 1.5 * quantile_cont(COLUMNS(* EXCLUDE (id, logerror, parcelid)), 0.75) OVER ()
                   - COLUMNS(* EXCLUDE (id, logerror, parcelid))
           ) AS "\0_outlier"
    FROM homes
)
SELECT * FROM scored WHERE greatest(*COLUMNS('_outlier$')) > 0

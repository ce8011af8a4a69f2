-- The band of logerror among the rows of the enclosing query.
CASE WHEN logerror > -6 AND logerror <= avg(logerror) OVER () - stddev_samp(logerror) OVER ()
     THEN '<-1sig'
     WHEN logerror > avg(logerror) OVER () - stddev_samp(logerror) OVER ()
          AND logerror <= avg(logerror) OVER () + stddev_samp(logerror) OVER ()
     THEN '-1sig~1sig'
     WHEN logerror > avg(logerror) OVER () + stddev_samp(logerror) OVER () AND logerror <= 10
     THEN '>1sig' END

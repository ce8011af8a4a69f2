CASE WHEN garagetotalsqft <= 0 THEN NULL
     WHEN garagetotalsqft <= 136 THEN '(0, 136]'
     WHEN garagetotalsqft <= 428 THEN '(136, 428]'
     WHEN garagetotalsqft <= 567 THEN '(428, 567]'
     WHEN garagetotalsqft <= 5000 THEN '(567, 5000]' END

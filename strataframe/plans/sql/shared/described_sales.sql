-- The study's sales in the layout of the wide extracts.
SELECT COLUMNS(lambda name: name NOT LIKE '%desc' OR name = 'propertyzoningdesc'),
       COLUMNS(lambda name: name LIKE '%desc' AND name <> 'propertyzoningdesc')
FROM (SELECT * FROM (${described_properties}) JOIN (${study_sales}) USING (parcelid))

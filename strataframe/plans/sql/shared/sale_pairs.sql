-- Every sale row with each record of its parcel.
SELECT * FROM (${described_properties}) JOIN (${sales}) USING (parcelid)

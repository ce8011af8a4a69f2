SELECT * FROM (${described_sales}) WHERE propertylandusetypeid = 261

${clean_properties}

${geolocated_sales}

SELECT ${all_without_nan} FROM properties_2017

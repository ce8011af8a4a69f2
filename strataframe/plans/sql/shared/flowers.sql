SELECT ${all_without_nan} FROM flowers

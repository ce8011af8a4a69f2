SELECT ${all_without_nan} FROM predictions_2017

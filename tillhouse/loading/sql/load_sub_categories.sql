SELECT * FROM loaded_sub_categories

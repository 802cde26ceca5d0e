SELECT * FROM {{strongest_shortages category_pairs=default_pairs}}

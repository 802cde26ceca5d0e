SELECT * FROM {{strongest_shortages category_pairs=export_pairs}}

SELECT * FROM {{latest_labels}}

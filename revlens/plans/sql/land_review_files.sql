SELECT * FROM {{landed}}

SELECT * FROM {{model_scores}}

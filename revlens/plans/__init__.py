"""Ready-made jobs: each reads the tables it needs from a folder and composes the operators."""

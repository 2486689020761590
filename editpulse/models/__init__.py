"""Machine learning models, trained with MLlib on features built with DataFrame operations.

Training and scoring are separate functions, so a saved model can score new data.
"""

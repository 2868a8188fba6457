"""Machine learning models that the dataset is built for.

Each job trains on the earlier dates, saves the model to a new directory, then reloads it to score
the later, held-out dates.
"""

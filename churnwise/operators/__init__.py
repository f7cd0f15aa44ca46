"""DataFrame -> DataFrame building blocks: cleaning, features, roll-ups, metrics, decisions."""

"""Record matching across different keys: duplicates within a table and renumbered customers."""

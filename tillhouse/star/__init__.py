"""The star schema: six dimensions and a fact table, built from denormalized sale lines."""

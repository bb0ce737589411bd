"""Multi-stage jobs: full warehouse refreshes and table transfers between data stores."""

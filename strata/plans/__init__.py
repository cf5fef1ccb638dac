"""Plans: compose the layers and run the warehouse's load, refresh and query jobs."""

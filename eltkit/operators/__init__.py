"""DataFrame operators shared by eltkit jobs."""

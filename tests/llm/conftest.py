"""The Spark session of these tests is the one in the folder above."""

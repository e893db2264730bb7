"""Reports and models over the history of flats and complexes."""

"""Small MLlib models that impute missing registry areas, act codes and document sizes."""

"""DataFrame operators for each feed, for images, mosaics and serving."""

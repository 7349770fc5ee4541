SELECT crawl_id, ordinal, outcome, image_link, attempts FROM publish_images

SELECT root_domain FROM domains

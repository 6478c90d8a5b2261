from webstrata.cli import main

main()

from voltlake.cli import main

main()
